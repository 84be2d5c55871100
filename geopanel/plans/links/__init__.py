"""The directed graph of travel links between places, which contains hubs and sink vertices."""
