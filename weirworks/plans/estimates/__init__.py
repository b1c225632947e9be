"""Single-pass approximations using fixed-size sketches, for when an exact count does not justify the shuffle cost."""
