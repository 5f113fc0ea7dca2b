-- Every labelled row's subset and fold, recomputed from its key.
SELECT passenger_id, survived,
       if(('0x' || md5('split:12345:' || passenger_id)[:8])::BIGINT % 100 < 80,
          'train', 'holdout') AS subset,
       if(subset = 'train',
          ('0x' || md5('fold:12345:' || passenger_id)[:8])::BIGINT % 10, NULL)::INT AS fold
FROM passengers_labelled
