"""Models trained on ratings and viewing behaviour."""
