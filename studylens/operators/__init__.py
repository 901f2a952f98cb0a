"""DataFrame -> DataFrame operators: the keyed fold, marts, filters, panels,
saved views, history, quality checks, condition and country reports,
approximate aggregates and the study-type model."""
