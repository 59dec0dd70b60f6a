"""Revenue and tip reports, and incrementally refreshed summaries."""
