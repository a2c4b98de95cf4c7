-- The package performance mart as the package refresh stores it.
SELECT * FROM package_performance
