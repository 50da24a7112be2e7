"""Job plans: feed loads, table builds, questions, catalogue reports and checks."""
