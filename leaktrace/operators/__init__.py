"""Reusable, skew-resistant DataFrame operators. None sends all the rows of a hot key through a single task."""
