"""Feature table schema, feature encoders and persisted encoder state."""
