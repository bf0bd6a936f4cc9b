"""Source table readers and the output stores that jobs write to."""
