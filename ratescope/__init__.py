"""ratescope: incident-rate analytics on Spark.

Given an event table and an exposure table (such as resident population), the
library cleans and joins them, computes rates and composition shares per unit,
profiles distributions, runs rank-based and contingency tests, fits Poisson and
negative-binomial regressions with an exposure offset, and ranks units by
residual and excess count. Every operator takes and returns Spark DataFrames;
only fixed-size summaries (model coefficients, bucket boundaries) reach the
Spark driver.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
