"""Generic DataFrame operators that are independent of the registry and tolerate heavy key skew."""
