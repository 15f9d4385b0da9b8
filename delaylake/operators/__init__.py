"""DataFrame-to-DataFrame operators; each one is a plan of built-in expressions."""
