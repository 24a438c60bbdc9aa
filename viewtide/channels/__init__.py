"""Reports on channels: growth, rank, profile history and a one-row scorecard."""
