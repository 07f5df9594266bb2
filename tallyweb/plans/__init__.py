"""Named jobs: each reads the landed tables and composes the operators."""
