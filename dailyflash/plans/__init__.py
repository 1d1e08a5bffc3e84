"""Report plans and the runnable jobs built from the operators."""
