"""The audit's jobs as lazy DataFrame plans."""
