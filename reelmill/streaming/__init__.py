"""Tables updated incrementally from Structured Streaming or periodic batch loads."""
