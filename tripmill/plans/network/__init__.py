"""Graph analysis with zones as nodes and the trips between them as edges."""
