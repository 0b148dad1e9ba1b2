"""lendwise: a Spark engine for retail-lending default risk and expected loss.

Raw loan applications and repayment records are loaded as text, typed into a
warehouse of clients, loans and payments, aggregated into delinquency
features, fed to a class-balanced logistic regression for probability of
default, and published as scores, views, files and expected-loss marts.
"""

__version__ = "0.1.0"
