-- Six plotted bean features and the class.
SELECT sample_id, CAST(Area AS DOUBLE) AS Area, Perimeter, AspectRation, Eccentricity, roundness, Compactness, Class FROM bean_samples
