"""Source readers. Every source yields rows with an arrival timestamp column, ``ts``."""
