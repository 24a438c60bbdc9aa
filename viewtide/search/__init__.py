"""Reports on search results: positions, presence and the channel co-occurrence graph."""
