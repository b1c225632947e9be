SELECT * FROM river_network
