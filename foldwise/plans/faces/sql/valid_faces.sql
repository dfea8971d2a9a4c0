SELECT id, label, pixels::DOUBLE[] AS pixels
FROM faces
WHERE label IS NOT NULL AND len(pixels) = 256 AND len([p FOR p IN pixels IF isfinite(p)]) = 256
