"""Data quality checks on a run's inputs. Each check returns a DataFrame of findings."""
