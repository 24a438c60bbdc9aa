"""The batch jobs that move captures from landing through bronze and silver to gold."""
