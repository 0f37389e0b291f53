"""Toxicity scoring that is robust to leetspeak, spaced-out letters and elongated words."""
