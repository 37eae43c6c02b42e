"""The persisted catalog and the result tables kept in sync with it."""
