"""Native column expressions, evaluated entirely in the JVM. None of these helpers triggers a Spark job."""
