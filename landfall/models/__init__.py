"""Models learned from load history: durations, failure risk, table growth and error causes."""
