"""River network jobs: upstream and downstream traversal, and fragmentation by dams."""
