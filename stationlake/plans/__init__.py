"""Jobs that tie sources, operators and sinks together, and reports over exported tables."""
