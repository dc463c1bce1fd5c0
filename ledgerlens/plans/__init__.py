"""The analyses, one module per domain; ``jobs`` binds them to input folders."""
