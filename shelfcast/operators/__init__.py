"""Generic DataFrame transforms with no sales- or podcast-specific logic."""
