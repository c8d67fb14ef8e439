SELECT flow_id, r.src_ip, r.dst_ip, flow_time, total_fwd_packet, r.label1, r.label2, packets
FROM read_flows r JOIN flows USING (flow_id)
WHERE r.src_ip = '10.152.152.11' AND r.label2 = 'P2P' AND epoch BETWEEN 1456185600 AND 1456272000
