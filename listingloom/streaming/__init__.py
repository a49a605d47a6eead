"""Tables that Structured Streaming keeps up to date as captures and records arrive."""
