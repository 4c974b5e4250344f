"""Models trained on case and reminder history."""
