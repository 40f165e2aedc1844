"""Movie similarity, user similarity and rating graph structure."""
