SELECT id, unnest(['transposed', 'flipped', 'darkened']) AS kind, label,
       unnest([
           [source.pixels[16 * (i % 16) + i // 16 + 1] FOR i IN range(256)],
           [source.pixels[16 * (15 - i // 16) + i % 16 + 1] FOR i IN range(256)],
           [source.pixels[i + 1] * if(i IN (0, 255), 1, 0.3::DOUBLE) FOR i IN range(256)]
       ]) AS pixels
FROM (${valid_faces}) AS source
