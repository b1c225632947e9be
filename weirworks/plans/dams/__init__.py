"""Jobs that analyze dams and the connectivity of their rivers."""
