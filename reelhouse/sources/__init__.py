"""Readers and writers: input tables, snapshot archives, warehouse tables, JDBC."""
