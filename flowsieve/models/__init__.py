"""Models fitted on flows: the isolation forest and complementary signals."""
