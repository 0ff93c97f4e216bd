"""DataFrame-to-DataFrame operators that the panel plans compose."""
