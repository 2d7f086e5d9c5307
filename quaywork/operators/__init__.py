"""Schema-agnostic batch jobs: load, copy, merge, amplify, compact and inspect."""
