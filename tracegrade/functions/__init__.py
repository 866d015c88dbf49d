"""Small, stateless column expressions, evaluated in the JVM wherever possible."""
