SELECT * FROM punctual.training_load
