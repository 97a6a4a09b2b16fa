"""Column-level helpers: exact numerics, time formatting and fixed labels."""
