"""Schema-independent ``DataFrame -> DataFrame`` operators."""
