"""DataFrame -> DataFrame operators for harmonizing, describing, imputing and estimating."""
