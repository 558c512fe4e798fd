"""optrisk: equity-option risk analytics as Spark DataFrame operators.

From vendor daily bars, option-chain sheets and exchange option volume for
any number of underlyings, the library cleans the inputs, estimates
historical volatility, values contracts with Black-Scholes (price, delta,
in-the-money probability, spot and volatility shocks), scores them on seven
liquidity and pricing risk flags, flags unusual option volume and builds
reports, all as lazy DataFrames that Spark plans and distributes.
"""

__version__ = "0.1.0"
