"""Jobs that process podcast shows, episodes and their source API responses."""
