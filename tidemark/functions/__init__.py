"""Column expressions shared by the operators: text, time and payload helpers."""
