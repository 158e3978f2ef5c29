"""Schema-agnostic DataFrame operators that take key, label and column names as arguments."""
