"""Models trained on the stored bars."""
