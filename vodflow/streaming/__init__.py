"""Running transforms as checkpointed Structured Streaming queries."""
