"""Models of the daily build, composed from the generic operators."""
