"""Pay analyses built on the compensation report: income distribution, costs and what-if scenarios."""
