"""Format conversations as training text and verify that it parses back to the original turns."""
