"""Generic DataFrame operators with no HR-specific logic. All remain parallel under heavy key skew."""
