"""Jobs that merge edits and new deliveries into stored tables."""
