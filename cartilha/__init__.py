"""A Spark lakehouse for a yearly literacy assessment.

Jobs live in four packages and all take a session and the location of the input tables:
``plans`` builds the Bronze, Silver and Gold layers, ``reports`` runs analytical queries on them,
``models`` fits statistical models, and ``streaming`` processes the stream of measurement events.
``schedule`` runs the batch pipeline, event ingestion and the dashboard as one job.
"""

__version__ = "0.1.0"
