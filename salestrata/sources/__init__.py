"""Data sources and sinks: inputs, stored tables, file drops and exports."""
