"""Data sources and sinks: input tables, text formats, the output store and file exports."""
