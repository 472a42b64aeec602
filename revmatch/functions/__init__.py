"""Column expressions for money, time, JSON text and payment classes. All run inside the JVM."""
