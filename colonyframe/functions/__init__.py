"""Column expressions: everything here stays inside Catalyst and whole-stage codegen."""
