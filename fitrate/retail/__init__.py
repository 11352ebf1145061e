"""Transform the retail vehicle sales feed into input tables for the next run."""
