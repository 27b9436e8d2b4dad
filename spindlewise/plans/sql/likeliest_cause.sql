SELECT machine_id, ts,
  CASE WHEN p_bearing IS NULL OR p_filter IS NULL THEN NULL WHEN p_bearing >= p_filter THEN 'BearingWear' ELSE 'CloggedFilter' END AS cause,
  CASE WHEN p_bearing IS NULL OR p_filter IS NULL THEN NULL WHEN p_bearing >= p_filter THEN p_bearing ELSE p_filter END AS probability
FROM labelled_post
