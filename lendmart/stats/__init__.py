"""Feature statistics: distributions, drift, correlation and predictive power for default.

NaN and infinite values are treated as missing throughout.
"""
