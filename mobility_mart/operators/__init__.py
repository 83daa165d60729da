"""Domain-independent distributed operators that handle data skew from hot keys."""
