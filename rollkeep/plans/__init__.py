"""Jobs that compose sources, operators and sinks."""
